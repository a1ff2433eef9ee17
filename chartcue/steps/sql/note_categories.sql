SELECT note_id, n.template_id,
       if(c.active = 1, coalesce(sub_category, master_category), NULL) AS category
FROM notes n
LEFT JOIN note_templates USING (template_id)
LEFT JOIN review_categories c USING (category_id)
