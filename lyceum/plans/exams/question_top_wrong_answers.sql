WITH mistakes AS (
    SELECT question_id, wrong_answer, user_id, count(DISTINCT user_id) OVER (PARTITION BY question_id) AS erring
    FROM $answers
    WHERE COLUMNS(['question_id', 'user_id', 'wrong_answer']) IS NOT NULL
)
SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY users DESC, answer))::INT AS place,
       answer, users, users / erring AS share
FROM (SELECT question_id, wrong_answer AS answer, erring, count(DISTINCT user_id) AS users FROM mistakes GROUP BY ALL)
QUALIFY place <= 3
