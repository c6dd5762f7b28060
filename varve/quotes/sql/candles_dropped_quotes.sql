-- uses: quotes_silver_load
WITH tested AS (
    SELECT *,
           CASE WHEN ticker = '' THEN 'blank_ticker'
                WHEN tipo_mercado <> '010' THEN 'other_market'
                WHEN least(preco_abertura, preco_minimo) <= 0 THEN 'not_positive'
                WHEN least(preco_abertura, preco_fechamento) < preco_minimo
                  OR greatest(preco_abertura, preco_fechamento) > preco_maximo THEN 'outside_range' END AS fault
    FROM quotes_silver_load
), judged AS (
    SELECT *,
           EXISTS (
               SELECT 1 FROM tested AS later
               WHERE later.fault IS NULL AND later.year > quote.year
                 AND later.ticker = quote.ticker AND later.data_pregao = quote.data_pregao
           ) AS restated
    FROM tested AS quote
)
SELECT year, coalesce(fault, if(restated, 'superseded', 'candle')) AS outcome,
       count(*) AS quotes, sum(volume_total)::DECIMAL(28, 2) AS volume_total
FROM judged
GROUP BY ALL
