SELECT _arquivo_origem, count(*) AS linhas, max(_ingerido_em) AS ingerido_em FROM flight_legs GROUP BY ALL
