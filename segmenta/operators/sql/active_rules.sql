-- List rules whose status is exactly 'use', from every day.
SELECT custom_segment, stat, word_list, segment_list, segment_sign, day FROM list_rules WHERE stat = 'use'
