WITH offer_history AS {{clean_offers}}
SELECT * FROM {{report_series}}
