-- uses: document_items
SELECT object_key, item_no,
       json_value(item, '$.id') ->> '$' AS id,
       json_value(item, '$.etag') ->> '$' AS etag,
       json_value(item, '$.snippet.title') ->> '$' AS snippet_title,
       json_value(item, '$.snippet.assignable') ->> '$' AS snippet_assignable,
       json_value(item, '$.snippet.localized.title') ->> '$' AS snippet_localized_title,
       json_value(item, '$.snippet.audience.age.min') ->> '$' AS snippet_audience_age_min
FROM document_items
