SELECT risk_label, n_train, (sum(n_train) OVER ()) / (count(*) OVER () * n_train) AS weight
FROM (SELECT risk_label, count(*) - CAST(ceil(0.3 * count(*)) AS BIGINT) AS n_train
      FROM risk_windows GROUP BY risk_label)
