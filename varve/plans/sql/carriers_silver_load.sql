SELECT icao, sigla_iata, razao_social, servico, cidade, uf, situacao, origem_cadastro, _arquivo_origem, _ingerido_em
FROM (
    SELECT *, 'nacional' AS origem_cadastro FROM carriers_national
    UNION ALL
    SELECT *, 'estrangeira' FROM carriers_foreign
)
