SELECT keyword, count(*) AS searches, count(DISTINCT user_id) AS users,
    len(list_distinct(flatten(list(items)))) AS products,
    count(*) FILTER (len(items) = 0) AS empty_results, empty_results / searches AS empty_share
FROM keyword_searches GROUP BY keyword
