SELECT dbid, row_number() OVER (ORDER BY db_version, timezone_version NULLS LAST, dbid) AS sort_no,
       db_name, db_version, timezone_version
FROM db_catalog
WHERE db_name NOT LIKE '%ASM%' AND regexp_matches(db_version, '^[0-9]')
