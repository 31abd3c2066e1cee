WITH loaded_events AS {{history_events}}
FROM {{kind_rollup}}
