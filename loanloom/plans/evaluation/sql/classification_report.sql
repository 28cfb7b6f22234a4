WITH counted AS (
    SELECT class, sum(if(actual = class AND predicted = class, n_loans, 0)) AS hits,
           sum(if(predicted = class, n_loans, 0)) AS calls,
           sum(if(actual = class, n_loans, 0))::BIGINT AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM confusion_matrix)
    GROUP BY class
), classes AS (
    SELECT class::VARCHAR AS label, if(calls = 0, 0, hits / calls) AS p,
           if(support = 0, 0, hits / support) AS r, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1,
           support
    FROM counted
), lines AS (
    SELECT * FROM classes
    UNION ALL
    SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support) FROM classes
    UNION ALL
    SELECT 'weighted avg', sum(p * support) / greatest(sum(support), 1),
           sum(r * support) / greatest(sum(support), 1),
           sum(f1 * support) / greatest(sum(support), 1), sum(support)
    FROM classes
)
SELECT label, p AS "precision", r AS recall, f1, support::BIGINT AS support,
       (SELECT sum(hits) / greatest(sum(support), 1) FROM counted) AS accuracy
FROM lines
