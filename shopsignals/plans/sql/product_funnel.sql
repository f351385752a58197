WITH shown AS (
    SELECT user_id, product_id, min(access_ts) AS reached FROM timed_contacts
    WHERE action = 'impression' AND user_id IS NOT NULL GROUP BY ALL
), viewed AS (
    SELECT user_id, product_id, min(access_ts) AS reached
    FROM timed_contacts JOIN shown USING (user_id, product_id)
    WHERE action = 'view' AND access_ts >= shown.reached GROUP BY ALL
), added AS (
    SELECT user_id, product_id, min(access_ts) AS reached
    FROM timed_contacts JOIN viewed USING (user_id, product_id)
    WHERE action = 'add' AND access_ts >= viewed.reached GROUP BY ALL
), checked AS (
    SELECT user_id, product_id, min(access_ts) AS reached
    FROM timed_contacts JOIN added USING (user_id, product_id)
    WHERE action = 'check' AND access_ts >= added.reached GROUP BY ALL
)
SELECT product_id, count(*) AS shown_users, count(viewed.reached) AS viewed_users,
    count(added.reached) AS added_users, count(checked.reached) AS checked_users
FROM shown
LEFT JOIN viewed USING (user_id, product_id)
LEFT JOIN added USING (user_id, product_id)
LEFT JOIN checked USING (user_id, product_id)
GROUP BY ALL
