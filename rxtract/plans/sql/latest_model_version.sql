WITH
-- include: versions
SELECT * FROM latest_versions
