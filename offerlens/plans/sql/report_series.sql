WITH lowest AS {{min_vs_ours}}, mean AS {{avg_vs_ours}}
SELECT 'Minimal Price vs Our Price' AS chart, 'Min price' AS series, offer_date, min_market_price AS value FROM lowest
UNION ALL SELECT 'Minimal Price vs Our Price', 'Our price', offer_date, our_price FROM lowest
UNION ALL SELECT 'Average Price vs Our Price', 'Average price', offer_date, avg_market_price FROM mean
UNION ALL SELECT 'Average Price vs Our Price', 'Our price', offer_date, our_price FROM mean
UNION ALL SELECT 'Our Rank Over Time', 'Our rank', offer_date, our_rank FROM {{our_rank_series}}
