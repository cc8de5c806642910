"""Given names that are looked for unless a table of names is passed.

Left out are only Don, Guy and Per, which are mostly other words.
"""

from __future__ import annotations

#: By gender and script: a name is replaced by another of its group.
GIVEN_NAMES = tuple(tuple(names.split()) for names in (
    "Aaron Abdul Abdullah Abraham Adam Adrian Ahmed Aidan Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfred "
    "Ali Allan Allen Amir Anders Andre Andrea Andreas Andrei Andrew Andrzej Andrés Angelo Anthony Antoine Anton Antonio Armando "
    "Arnold Arthur Arturo Barry Bastian Ben Benjamin Bernard Bernd Bill Bob Bobby Brad Bradley Brandon Brendan Brent Brett Brian "
    "Bruce Bruno Bryan Byron Calvin Cameron Carl Carlo Carlos Cedric Cesar Chad Charles Charlie Chris Christian Christoph "
    "Christopher Claude Clifford Colin Connor Craig Curtis Damien Dan Daniel Daniele Danny Darren David Dean Dennis Derek Diego "
    "Dieter Dimitri Dirk Dmitri Dominic Donald Douglas Duncan Dylan Earl Eddie Eduardo Edward Edwin Elias Elijah Emil Emmanuel "
    "Enrique Eric Erik Ernest Ernesto Ethan Eugene Evan Fabian Felipe Felix Fernando Filip Florian Francesco Francis Francisco "
    "Frank Franz François Fred Frederick Friedrich Gabriel Gareth Gary Gavin Geoffrey Georg George Gerald Gerard Gerhard Gilbert "
    "Giovanni Giuseppe Glenn Gordon Graham Greg Gregory Guido Guillaume Gustav Gustavo Hans Harald Harold Harry Harvey Hassan "
    "Hector Heinrich Heinz Helmut Henri Henrik Henry Herbert Herman Howard Hugh Hugo Ian Ibrahim Igor Isaac Ivan Jack Jackson "
    "Jacob Jacques Jaime Jake Jakob Jamal James Jan Jason Javier Jean Jeff Jeffrey Jens Jeremy Jerome Jerry Jesse Jesús Jim Jimmy "
    "Joachim Joe Joel Johan Johann Johannes John Johnny Jon Jonas Jonathan Jordan Jorge Jose Josef Joseph Joshua José Juan Julian "
    "Julien Julio Justin Jürgen Karim Karl Keith Ken Kenneth Kevin Klaus Kurt Kyle Larry Lars Laurent Lawrence Lee Leo Leon "
    "Leonard Leonardo Leroy Liam Logan Lorenzo Louis Luca Lucas Luigi Luis Lukas Luke Mahmoud Malcolm Manuel Marc Marcel Marco "
    "Marcus Mario Marius Mark Markus Martin Marvin Mateo Mathieu Matteo Matthew Matthias Maurice Max Maximilian Mehmet Michael "
    "Michel Miguel Mike Mikhail Milan Mohamed Mohammad Mohammed Muhammad Mustafa Nathan Nathaniel Neil Nicholas Nicolas Niels "
    "Nigel Nikolai Noah Norman Oleg Oliver Olivier Omar Oscar Oskar Otto Owen Pablo Paolo Pascal Patrick Paul Paulo Pavel Pedro "
    "Peter Philip Philipp Philippe Phillip Pierre Pietro Piotr Rafael Rainer Raj Ralf Ralph Ramon Raphael Ray Raymond Raúl René "
    "Ricardo Richard Rick Robert Roberto Robin Rodney Rodrigo Roger Roland Roman Ron Ronald Ross Roy Ruben Rudolf Russell Ryan Sam "
    "Samuel Scott Sean Sebastian Sergei Sergio Seth Shane Shaun Shawn Simon Stanley Stefan Stefano Stephan Stephen Steve Steven "
    "Stuart Sven Ted Terry Theodore Thierry Thomas Tim Timothy Tobias Todd Tom Tomas Tommy Tony Travis Trevor Tyler Uwe Valentin "
    "Victor Viktor Vincent Vincenzo Vladimir Walter Warren Wayne Werner Wesley Wilhelm William Wolfgang Xavier Yann Yusuf Yves "
    "Zachary",
    "Abigail Adele Adriana Agnes Aisha Alexandra Alexis Alice Alicia Alison Allison Amanda Amber Amelia Amina Amy Amélie Ana "
    "Anastasia Angela Angelica Anita Anja Ann Anna Anne Annette Annie Antonia Ashley Astrid Audrey Barbara Beatrice Beatriz "
    "Bernadette Beth Betty Beverly Birgit Bonnie Brenda Brigitte Brittany Camila Camille Carla Carmen Carol Carolina Caroline "
    "Carolyn Catherine Cecilia Chantal Charlotte Chiara Chloe Christina Christine Cindy Claire Clara Claudia Colleen Connie "
    "Constance Crystal Cynthia Cécile Daniela Danielle Deborah Debra Denise Diana Diane Dolores Donna Doris Dorothy Edith Eileen "
    "Elaine Eleanor Elena Elisa Elisabeth Eliza Elizabeth Elke Ella Ellen Elsa Emily Emma Erica Erika Esther Eva Evelyn Fatima "
    "Felicity Fiona Florence Frances Francesca Françoise Frieda Gabriela Gabriele Gail Geraldine Gertrud Gina Giulia Gloria Greta "
    "Gudrun Hannah Harriet Heather Heidi Heike Helen Helena Helga Hilda Hélène Ingrid Irene Irina Irma Isabel Isabella Isabelle "
    "Jacqueline Jana Jane Janet Janice Jasmine Jeanne Jenna Jennifer Jenny Jessica Jill Joan Joanna Joanne Jocelyn Josephine Joyce "
    "Juana Judith Judy Julia Juliana Julie Juliette Karen Karin Katarina Kate Katharina Katherine Kathleen Kathryn Kathy Katie "
    "Katja Katrin Kayla Kelly Khadija Kim Kimberly Kirsten Kristen Kristin Kristina Larissa Laura Lauren Laurie Layla Lea Leah "
    "Leila Lena Leslie Lillian Linda Lisa Lois Lorraine Louise Lucia Lucy Luisa Lydia Lynn Madeleine Madison Manon Manuela "
    "Margaret Margarita Margot Maria Mariana Marianne Marie Marilyn Marina Marion Marisa Marlene Marta Martha Martina Mary María "
    "Mathilde Maureen Megan Melanie Melissa Mercedes Mia Michele Michelle Mildred Miriam Molly Monica Monika Monique Nadia Nancy "
    "Naomi Natalia Natalie Natasha Nicole Nina Noemi Nora Norma Olga Olivia Pamela Patricia Paula Pauline Penelope Petra Phyllis "
    "Pilar Priya Rachel Ramona Raquel Rebecca Regina Renate Renée Rita Roberta Rosa Rosemary Roxanne Ruth Sabine Sabrina Sally "
    "Samantha Sandra Sara Sarah Shannon Sharon Sheila Shirley Silke Silvia Simone Sofia Sonia Sophia Sophie Stefanie Stella "
    "Stephanie Susan Susana Susanne Suzanne Svetlana Sylvia Sylvie Tamara Tanja Tanya Tara Tatiana Teresa Theresa Tiffany Tina "
    "Tracy Ursula Ute Valentina Valerie Vanessa Vera Veronica Veronika Victoria Virginia Vivian Wanda Wendy Yasmin Yolanda Yvonne "
    "Zainab Zoe",
    "Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Владислав Вячеслав "
    "Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Марк Матвей "
    "Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Юрий Яков Ярослав",
    "Александра Алина Алиса Алла Анастасия Анна Антонина Валентина Валерия Варвара Вера Виктория Галина Дарья Диана Евгения "
    "Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария "
    "Надежда Наталья Нина Оксана Ольга Полина Раиса Светлана София Тамара Татьяна Ульяна Юлия Яна",
    "Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γιάννης Γιώργος Δημήτρης Ηλίας Θανάσης Κώστας Μιχάλης Νίκος Πέτρος Παναγιώτης Παύλος "
    "Σπύρος Στέλιος Χρήστος",
    "Άννα Αγγελική Αικατερίνη Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κατερίνα Μαρία Παναγιώτα Σοφία "
    "Χριστίνα",
))
