SELECT genome, scaffold, span_start, span_end, span_end - span_start + 1 AS span_length FROM spans
