SELECT * FROM reported WHERE sic IS NOT NULL AND tag IN (SELECT tag FROM metrics)
