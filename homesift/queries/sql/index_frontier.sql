SELECT crawl_id, page_no::INTEGER AS page_no,
    'https://ads.example/category/katoikies?pref=' || pref || '&page=' || page_no
        || '&ads-per-page=100' AS url,
    planned_at
FROM (SELECT *, unnest(generate_series(1, max_pages)) AS page_no FROM crawl_plan)
