SELECT setting_id, product, sender, recipients, to_header, 'Rank Change Alert' AS subject, line
FROM {{alert_lines}}
