-- Union of every integrity check.
SELECT DISTINCT * FROM (
  SELECT * FROM {{check_not_null}} a
  UNION ALL SELECT table_name, rule, row_key FROM {{check_primary_key}} b
  UNION ALL SELECT * FROM {{check_unique}} c
  UNION ALL SELECT * FROM {{check_foreign_keys}} d
  UNION ALL SELECT * FROM {{check_rules}} e
)
