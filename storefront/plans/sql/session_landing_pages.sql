-- Landing page of each cohort session, kept when it is /home or /lander-1.
SELECT DISTINCT f.website_session_id, v.pageview_url AS landing_page
  FROM (SELECT v.website_session_id, MIN(v.website_pageview_id) AS min_pv_id
  FROM website_pageviews v JOIN website_sessions s ON s.website_session_id = v.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-07-28' AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    AND v.website_pageview_id >= (SELECT MIN(website_pageview_id) FROM website_pageviews WHERE pageview_url = '/lander-1')
  GROUP BY v.website_session_id) f JOIN website_pageviews v ON v.website_pageview_id = f.min_pv_id
  WHERE v.pageview_url IN ('/home', '/lander-1')
