-- uses: walked_pages
SELECT run_id, region_code, page_no, page_id, n_items, items_before, chain_end FROM walked_pages
