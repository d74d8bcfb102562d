WITH abusers AS (
    SELECT DISTINCT user_id FROM post_mortem WHERE depth <= 1 AND user_id IS NOT NULL
),
whitelisted AS (
    SELECT user_id FROM wallet_users WHERE is_whitelist = 1
),
senders AS (
    (SELECT user_id FROM wallet_users UNION SELECT user_id FROM abusers) EXCEPT SELECT user_id FROM whitelisted
),
pairs AS (
    SELECT src AS user_id, dst AS label_id, sum(len(transactions))::BIGINT AS n_transactions
    FROM transfers
    WHERE dst IN (SELECT user_id FROM abusers) AND len(transactions) > 0
    GROUP BY src, dst
),
handed AS (
    SELECT
        *,
        n_transactions * if(
            label_id IN (SELECT user_id FROM whitelisted), 1, 1 / (1 + sum(n_transactions) OVER (PARTITION BY label_id))
        ) AS contribution
    FROM pairs
)
SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY round(contribution, 12) DESC, label_id))::INT AS place,
    label_id,
    n_transactions,
    contribution,
    sum(contribution) OVER (PARTITION BY user_id) AS total_contribution
FROM handed
SEMI JOIN senders USING (user_id)
QUALIFY place <= 3
