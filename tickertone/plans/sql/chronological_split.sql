SELECT stock, date, target, row_number() OVER (PARTITION BY stock ORDER BY date) AS sample_no,
       count(*) OVER (PARTITION BY stock) AS n_samples,
       if(5 * sample_no <= 4 * n_samples, 'train', 'test') AS split
FROM {{sequence_samples}}
WHERE step = 1
