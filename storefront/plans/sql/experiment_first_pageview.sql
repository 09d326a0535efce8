-- Lowest page-view id of the new landing page.
SELECT MIN(website_pageview_id) AS first_pageview_id FROM website_pageviews WHERE pageview_url = '/lander-1'
