SELECT lang, tag, count(*) AS n,
       sum(pow(0.5, ((SELECT epoch_us(max(received_at)) FROM messages) - epoch_us(received_at)) / 600e6)) AS score
FROM uses
GROUP BY lang, tag
