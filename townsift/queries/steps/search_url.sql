-- needs: search_queries
SELECT url, count(*) AS searches FROM search_queries GROUP BY url
