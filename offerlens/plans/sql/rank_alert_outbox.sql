WITH offer_history AS {{clean_offers}}
SELECT setting_id, sender, recipients, to_header, 'Rank Change Alert' AS subject, count(*) AS n_changes,
       e'Rank change detected:\n\n' || string_agg(line, e'\n' ORDER BY line_no)
           || e'\n\nAutomated notification (Task 4).' AS body
FROM {{alert_lines}}
GROUP BY setting_id, sender, recipients, to_header
