SELECT * FROM {{quick_quote}}
