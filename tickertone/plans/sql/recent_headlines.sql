SELECT * FROM {{archived_headlines}} WHERE post_time >= fetched_at - INTERVAL 8 HOUR
