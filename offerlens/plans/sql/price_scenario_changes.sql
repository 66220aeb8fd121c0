WITH offer_history AS {{projected_offers}}
SELECT * FROM {{rank_changes}}
