-- Puts the next catalog and rules in the place of the present ones.
param_catalog AS (FROM param_catalog_next),
key_rules AS (FROM key_rules_next),
event_rules AS (FROM event_rules_next)
