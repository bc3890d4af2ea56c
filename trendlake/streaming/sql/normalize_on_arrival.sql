-- uses: document_items, announced
SELECT object_key, item_no,
       json_value(item, '$.id') ->> '$' AS id,
       json_value(item, '$.snippet.title') ->> '$' AS snippet_title
FROM document_items SEMI JOIN announced USING (object_key)
