WITH $mentions,
tones AS (
    SELECT crypto_id, fetch_date::DATE AS fetch_day,
        avg(sentiment_score) FILTER (channel = 'news') AS news_tone,
        sum((sentiment_score * 10000)::BIGINT * weight) FILTER (channel = 'social')
            / sum(10000::BIGINT * weight) FILTER (channel = 'social') AS social_tone
    FROM (SELECT *, if(score >= 1, score, 1) AS weight FROM mentions)
    WHERE crypto_id IS NOT NULL AND sentiment_score IS NOT NULL
    GROUP BY ALL
)
SELECT *, (news_tone < 0) <> (social_tone < 0) AS disagree FROM tones
