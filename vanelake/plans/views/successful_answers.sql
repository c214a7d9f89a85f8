-- The calls that brought a payload.
SELECT * EXCLUDE (body), CASE WHEN succeeded THEN body END AS body
FROM distinct_calls WHERE succeeded
