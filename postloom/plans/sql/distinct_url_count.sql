SELECT count(DISTINCT token) AS n_urls FROM tokens WHERE contains(token, 'http')
