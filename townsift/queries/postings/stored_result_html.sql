-- The HTML of the stored result pages.
SELECT html FROM search_pages
