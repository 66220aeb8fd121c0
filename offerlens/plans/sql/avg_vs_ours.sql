SELECT * FROM {{avg_market_price}} JOIN {{our_mean_price}} USING (offer_date)
