-- uses: responses
-- Every element of a usable page's items.
SELECT page_id, run_id, region_code, fetched_at,
       generate_subscripts(items, 1)::INT - 1 AS item_no, unnest(items) AS item
FROM responses
