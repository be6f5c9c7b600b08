-- Each product's current row once the updates count too.
-- uses: all_versions
SELECT * FROM all_versions
QUALIFY row_number() OVER (PARTITION BY nm_id ORDER BY version_ts DESC, vol DESC NULLS LAST) = 1
