-- uses: ticker_directory
SELECT search_no, ticker
FROM (VALUES (1, ' ef '), (2, '11'), (3, '%'), (4, ' ')) AS searches (search_no, wanted)
JOIN ticker_directory ON contains(ticker, upper(trim(wanted)))
WHERE published
