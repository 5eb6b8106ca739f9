WITH shown AS {{recent_headlines}} SELECT * FROM {{appended_posts}}
