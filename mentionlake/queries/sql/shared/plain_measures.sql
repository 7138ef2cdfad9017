count(*) FILTER (channel = 'news') AS news_count,
    count(*) FILTER (channel = 'social') AS social_count,
    avg(sentiment_score) FILTER (channel = 'news') AS avg_news_sentiment,
    avg(sentiment_score) FILTER (channel = 'social') AS avg_social_sentiment,
    sum(comment_count)::BIGINT AS total_comments,
    sum(score)::BIGINT AS total_score
