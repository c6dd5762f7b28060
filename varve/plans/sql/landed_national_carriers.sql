-- uses: carriers_bronze_load
SELECT * FROM carriers_bronze_load WHERE _arquivo_origem = 'empresas_nacionais.csv'
