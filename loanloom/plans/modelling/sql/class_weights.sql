SELECT if(status_default = 1, 1, 0) AS default_flag, count(*) AS n_loans,
       count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER () / (count(*) * count(*) OVER ()) AS weight
FROM dwh_loans
GROUP BY 1
