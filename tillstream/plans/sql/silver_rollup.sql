{{category_rollup}}
