-- Codes of the dictionary of $day whose description or segment contains 'Nova' or 'Zeta'.
SELECT coalesce(list_sort(list_distinct(list(new_code))), []) AS segment_list
FROM ($dictionary) d
WHERE coalesce(contains(description, 'Nova'), false) OR coalesce(contains(segment, 'Nova'), false)
   OR coalesce(contains(description, 'Zeta'), false) OR coalesce(contains(segment, 'Zeta'), false)
