-- What counts as a view, in whichever feed it occurs.
SELECT * FROM line_items WHERE successful AND user_id IS NOT NULL AND product_id IS NOT NULL
