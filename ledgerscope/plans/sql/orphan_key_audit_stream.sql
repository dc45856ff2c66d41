SELECT * FROM {{orphan_key_audit}} AS q
