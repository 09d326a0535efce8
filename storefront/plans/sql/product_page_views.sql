-- Every distinct view of the listing page.
SELECT DISTINCT website_session_id, website_pageview_id, created_at AS product_seen_at
FROM website_pageviews WHERE pageview_url = '/products'
