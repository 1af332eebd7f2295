-- uses: activity_panel
SELECT * FROM activity_panel WHERE kind <> 'horse'
