WITH paths AS (
    SELECT path, flatten(list(DISTINCT above)) AS above,
        coalesce(list_sort(list(DISTINCT CASE
            WHEN is_bigint THEN 'bigint'
            WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
            WHEN json_kind = 'VARCHAR' THEN 'string'
            ELSE lower(json_kind)
        END) FILTER (json_kind <> 'NULL')), ['string']) AS kinds
    FROM payload_values
    GROUP BY path
), typed AS (
    SELECT *, CASE WHEN len(kinds) = 1 OR kinds = ['bigint', 'double'] THEN kinds[-1] END AS kind
    FROM paths
)
SELECT path, coalesce(kind, 'string') AS data_type
FROM typed t
WHERE NOT EXISTS (SELECT 1 FROM typed p WHERE p.kind IS NULL AND list_contains(t.above, p.path))
