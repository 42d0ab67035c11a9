WITH documents AS (
    SELECT line_id, if(json_valid(line_text), line_text, NULL)::JSON AS doc FROM event_export
), allowed (paths, types) AS (
    VALUES (['$', '$.app_info', '$.geo', '$.device', '$.event_params[]', '$.event_params[].value'],
            ['OBJECT']),
           (['$.event_params'], ['ARRAY']),
           (['$.event_timestamp', '$.event_params[].value.int_value'], ['BIGINT', 'UBIGINT']),
           (['$.event_params[].value.double_value'], ['BIGINT', 'UBIGINT', 'DOUBLE']),
           (['$.event_date', '$.event_name', '$.user_pseudo_id', '$.platform', '$.received_at',
             '$.app_info.id', '$.app_info.version', '$.geo.country', '$.geo.city',
             '$.device.mobile_brand_name', '$.device.mobile_model_name', '$.device.language',
             '$.event_params[].key', '$.event_params[].value.string_value'], ['VARCHAR'])
), mistyped AS (
    SELECT line_id
    FROM documents, json_tree(doc) AS node, allowed
    WHERE list_contains(paths, regexp_replace(replace(node.fullkey, '"', ''), '\[\d+\]', '[]', 'g'))
      AND node.type <> 'NULL' AND NOT list_contains(types, node.type)
), accepted AS (
    SELECT line_id, doc,
           json_transform(doc -> '$.event_params',
                          '[{"key": "VARCHAR", "value": {"int_value": "BIGINT"}}]') AS event_params
    FROM documents ANTI JOIN mistyped USING (line_id)
    WHERE regexp_full_match(doc ->> 'event_date', '\d{4}-\d{2}-\d{2}')
      AND try_cast(doc ->> 'event_date' AS DATE) IS NOT NULL
      AND try_cast(doc ->> 'event_timestamp' AS BIGINT) IS NOT NULL
      AND try_cast(doc ->> 'received_at' AS TIMESTAMP) IS NOT NULL
      AND (doc ->> 'event_name') IS NOT NULL
)
SELECT line_id, doc IS NOT NULL AS accepted, (doc ->> 'event_date')::DATE AS event_date,
       (doc ->> 'event_timestamp')::BIGINT AS event_timestamp, doc ->> 'event_name' AS event_name,
       doc ->> 'user_pseudo_id' AS user_pseudo_id, doc ->> '$.app_info.id' AS id,
       doc ->> '$.geo.country' AS country,
       if(doc IS NULL, NULL, coalesce(len(event_params), 0))::INT AS n_params,
       list_filter(event_params, lambda p: p.key = 'requestId')[1].value.int_value AS request_id
FROM event_export LEFT JOIN accepted USING (line_id)
