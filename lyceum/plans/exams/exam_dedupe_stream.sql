SELECT * FROM exam_paper_feed QUALIFY exam_id IS NULL OR seq = min(seq) OVER (PARTITION BY exam_id)
