SELECT setting_id, part, sender, recipients, to_header,
       'Rank Change Alert' || CASE WHEN part > 1 THEN ' (part ' || part || ')' ELSE '' END AS subject,
       count(*) AS n_changes,
       e'Rank change detected:\n\n' || string_agg(line, e'\n' ORDER BY line_no)
           || e'\n\nAutomated notification (Task 4).' AS body
FROM (SELECT *, (line_no + 49) // 50 AS part FROM {{alert_lines}})
GROUP BY setting_id, part, sender, recipients, to_header
