-- The spoken languages that do not count as skills.
('Finnish', 'English', 'Swedish', 'Norwegian', 'Danish', 'German', 'French', 'Spanish', 'Russian')
