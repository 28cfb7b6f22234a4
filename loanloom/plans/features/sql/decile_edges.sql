SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges
FROM (SELECT feature, list(number ORDER BY number) AS sorted
      FROM loan_numbers WHERE number IS NOT NULL GROUP BY feature)
