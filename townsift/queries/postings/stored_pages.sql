-- Each stored result page once, with the digest by which its HTML is known.
SELECT DISTINCT *, md5(html) AS doc FROM search_pages
