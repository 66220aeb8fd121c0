SELECT product, offer_date, seller, price FROM {{day_prices}}
