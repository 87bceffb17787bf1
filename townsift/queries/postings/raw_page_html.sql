-- The HTML of the raw web pages.
SELECT html FROM pages
