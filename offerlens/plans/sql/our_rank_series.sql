SELECT offer_date, price_rank AS our_rank FROM {{seller_daily_rank}} WHERE seller = 'Our company'
