SELECT inspection_id, overall_score, inspection_grade FROM inspection
