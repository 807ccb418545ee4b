versions AS (
    SELECT *,
        if(regexp_full_match(model_version, ' *[+-]?[0-9]{1,18} *'), trim(model_version), NULL)::BIGINT
            AS number
    FROM model_versions
),
latest_versions AS (
    SELECT model_name, greatest(coalesce(max(number), 1), 1) AS latest_version,
        count(number) AS version_count, count(model_version) - count(number) AS ignored_count
    FROM (SELECT model_name FROM model_versions UNION SELECT model_name FROM serving_endpoints)
    LEFT JOIN versions USING (model_name)
    GROUP BY model_name
)
