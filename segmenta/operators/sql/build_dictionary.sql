-- The dictionary job's output for day $day.
$dictionary
