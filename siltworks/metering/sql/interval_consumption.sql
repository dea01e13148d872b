-- uses: counter_steps
SELECT *, greatest(index_change, 0) AS consumption, index_change < 0 AS went_back
FROM counter_steps
