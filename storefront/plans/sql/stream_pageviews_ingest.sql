-- Every distinct page view once.
SELECT DISTINCT * FROM website_pageviews
