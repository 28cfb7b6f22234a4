SELECT feature, default_flag,
       if(number IS NULL, NULL, len([edge FOR edge IN edges IF edge < number]))::VARCHAR AS bin
FROM loan_numbers LEFT JOIN decile_edges USING (feature)
UNION ALL
SELECT feature, default_flag, category FROM loan_categories
