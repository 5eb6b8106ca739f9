WITH shown AS {{recent_tweets}} SELECT * FROM {{appended_posts}}
