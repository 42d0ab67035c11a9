SELECT DISTINCT param_key
FROM param_catalog
WHERE param_key NOT IN (SELECT param_key FROM key_rules WHERE is_allowed OR is_ignored)
