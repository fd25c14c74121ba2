SELECT * FROM {{premium_quote}}
