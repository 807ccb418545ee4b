WITH
-- include: versions
SELECT force_update, endpoint_name, model_name,
    if(force_update AND served IS DISTINCT FROM latest_version, 'update', 'keep') AS action,
    if(force_update, latest_version, served) AS served_version
FROM (SELECT *, served_version AS served, unnest([false, true]) AS force_update FROM serving_endpoints)
JOIN latest_versions USING (model_name)
UNION ALL
SELECT unnest([false, true]), model_name, model_name, 'create', latest_version
FROM latest_versions ANTI JOIN serving_endpoints USING (model_name)
